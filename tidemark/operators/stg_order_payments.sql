SELECT order_id, payment_sequential, lower(payment_type) AS payment_type, payment_installments, payment_value
FROM order_payments
