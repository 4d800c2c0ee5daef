-- Order payments as staged.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments_dataset
