"""Preparation of training text: cleaning, deduplication, mixing and storage of document collections."""
