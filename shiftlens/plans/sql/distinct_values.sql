SELECT DISTINCT outlet_code FROM assignments
