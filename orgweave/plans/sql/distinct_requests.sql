-- The request log with each request once.
SELECT DISTINCT ON (request_id) * FROM api_requests
