"""Entry points for all jobs and analyses, each taking a SparkSession and a landing folder.

The folder contains ``ssh_lines``, ``linux_lines``, ``hdfs_lines``, ``block_labels``,
``label_files`` and ``log_files``, each as ``NAME.parquet``. Functions that run a job create a
new scratch warehouse to isolate its output from other runs.
"""
