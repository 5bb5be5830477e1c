"""Detection and redaction of email addresses, IP addresses, card numbers and phone numbers in pure Spark SQL."""
