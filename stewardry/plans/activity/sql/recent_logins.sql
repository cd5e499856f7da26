SELECT * FROM login_activity WHERE last_login > TIMESTAMP '2023-12-16'
