SELECT id, name, division FROM university
WHERE is_active IS TRUE AND is_test_data IS FALSE AND product_plan = 'CONNECT' AND division <> 'JUCO_CC'
