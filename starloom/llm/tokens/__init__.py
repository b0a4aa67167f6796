"""Exact byte-pair encoding by dynamic programming over prefixes: token ids, token counts and truncation."""
