"""Preparing text for language-model training: filters, scans, fingerprints, mixing and tokenizing."""
