"""Helpers for scalable query plans: skew handling, bounded broadcasts and reliable checkpoints."""
