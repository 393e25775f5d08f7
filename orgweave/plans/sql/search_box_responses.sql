-- The responses to the searches that the search box sends.
-- Reads search_box_searches in place of distinct_requests.
SELECT request_id, results FROM search_responses
