SELECT * FROM login_attempts WHERE succeeded
