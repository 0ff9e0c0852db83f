-- The engagement funnel of every test.
SELECT * EXCLUDE start_time FROM funnels
