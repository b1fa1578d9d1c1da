"""Operators that turn raw web text into training data: filtering, deduplication,
decontamination, masking of personal data, extraction and packing."""
