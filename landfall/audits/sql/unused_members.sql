SELECT key_column, member_id FROM members
EXCEPT
SELECT * FROM (UNPIVOT (SELECT COLUMNS('_id$') FROM fact) ON *)
