"""Detect and redact personally identifiable information (PII).

High-recall patterns generate overlapping spans (``candidates``), boosted trees score each span on
its format and context (``features``, ``boosting``), and calibrated thresholds select the spans to
redact (``detector``). ``examples`` generates synthetic training data for users without annotations.
"""
