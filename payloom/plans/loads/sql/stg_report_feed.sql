SELECT * FROM payment_reports
