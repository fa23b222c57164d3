"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce overlapping candidate spans, boosted trees score each by format and
context, and thresholds calibrated on held-out spans select the redactions. All three steps are
built-in Spark expressions; no Python runs on the executors, and no text is shuffled.
"""
