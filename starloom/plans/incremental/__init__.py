"""Incrementally update stored tables from change feeds, without a full reload.

Changes may be duplicated, arrive out of order or be split across batches. Every job here converges to the same
tables regardless, and is idempotent: reapplying a batch is a no-op.
"""
