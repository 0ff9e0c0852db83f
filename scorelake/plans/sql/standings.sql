-- The takers of each test, ranked by questions finally right.
SELECT test_id, student_id, p.points, count(*) OVER (PARTITION BY test_id) AS takers,
       rank() OVER (PARTITION BY test_id ORDER BY p.points DESC) AS place,
       (rank() OVER (PARTITION BY test_id ORDER BY p.points) - 1) / takers AS share_below
FROM points p
