SELECT call_id, right('0000000000' || rut_cliente, 10) AS rut, call_date, campaign,
       translate(trim(outcome, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS outcome
FROM sales_calls
