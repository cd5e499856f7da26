SELECT * FROM expired_responses
