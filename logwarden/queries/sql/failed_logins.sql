SELECT * FROM login_attempts WHERE NOT succeeded
