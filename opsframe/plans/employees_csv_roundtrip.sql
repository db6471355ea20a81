-- Employees exactly as stored.
SELECT * FROM employees
