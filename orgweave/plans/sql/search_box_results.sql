-- What the page lists for everything typed into the search box.
SELECT
    request_id, query, route, dept_filter,
    CASE
        WHEN siret IS NULL THEN coalesce(results, [])
        ELSE [{'siret': siret, 'name': name, 'address_city': city, 'is_association': is_association}]
    END AS results
FROM route_search_box
LEFT JOIN unique_records ON route = 'siret' AND siret = query
LEFT JOIN search_box_responses USING (request_id)
