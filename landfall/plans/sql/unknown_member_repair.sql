SELECT dimension, member_id, bool_and(added) AS added
FROM (SELECT dimension, member_id, false AS added FROM members
      UNION ALL SELECT dimension, member_id, true FROM defaults)
GROUP BY ALL
