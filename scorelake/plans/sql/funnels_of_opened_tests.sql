-- The engagement funnels of the tests that open in the window.
SELECT * EXCLUDE start_time FROM funnels WHERE start_time >= '{since}' AND start_time < '{until}'
