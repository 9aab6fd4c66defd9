"""Training-data preparation on Spark: rules, deduplication, decontamination, PII, mixing, counts."""
