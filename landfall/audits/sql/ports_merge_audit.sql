SELECT port_id, count(DISTINCT l.label) AS listed_labels, count(DISTINCT w.label) AS web_labels,
       count(DISTINCT l.label) FILTER (placeholder) AS placeholders,
       CASE WHEN listed_labels = 0 THEN 'web_only' WHEN placeholders = 0 THEN 'listed'
            WHEN web_labels > 0 THEN 'replaced' ELSE 'unresolved' END AS outcome
FROM listed_ports l
FULL JOIN web_ports w USING (port_id)
GROUP BY port_id
