SELECT * FROM block_aggregate
