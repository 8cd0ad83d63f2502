SELECT id, name FROM university WHERE is_active IS TRUE AND is_test_data IS FALSE
