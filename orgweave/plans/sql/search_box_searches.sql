-- The searches that the page sends for the texts typed into its search box.
SELECT request_id, 'search' AS endpoint, query AS argument, dept_filter AS dept, NULL::VARCHAR AS postal_code
FROM route_search_box
WHERE route = 'text'
