-- Ids on two or more stored rows, with the number of distinct versions.
SELECT r.id, r.rows, v.versions, r.first_modified, r.last_modified
FROM (SELECT id, count(*) AS rows, min(modified_at) AS first_modified, max(modified_at) AS last_modified
      FROM bank_transactions GROUP BY id HAVING count(*) >= 2) r
JOIN (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM bank_transactions) GROUP BY id) v
  ON v.id = r.id
