"""Spark jobs for a short-term rental marketplace.

Captured category and detail pages become typed listing records, which keep a
listings table current through batch or streaming upserts. On that table the package
answers searches, market statistics and district reports, and retrieves and renders
matching listings as text for question answering.
"""
