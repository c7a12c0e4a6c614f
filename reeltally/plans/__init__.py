"""Analyses of the typed ``users``, ``movies`` and ``ratings`` tables, composed from operators."""
