"""Interfaces for embedding and chat models, with offline and hosted implementations."""
