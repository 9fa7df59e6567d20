-- with: fk_orphans
SELECT * FROM fk_orphans
