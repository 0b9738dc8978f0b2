SELECT *, (arrival_count - usual_count) / greatest(
           1, 1.4826 * median(abs(arrival_count - usual_count))
                       OVER (PARTITION BY port_id, month(arr_date))) AS score
FROM (SELECT *, median(arrival_count) OVER (PARTITION BY port_id, month(arr_date)) AS usual_count
      FROM port_days)
QUALIFY abs(score) > 3.5
