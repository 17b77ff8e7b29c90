-- Payment dimension.
WITH payments AS (SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown')) t(payment_type_id, payment_type_label))
SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_label FROM payments;
