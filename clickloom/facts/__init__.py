"""Flat event, session, user, page and order fact tables for downstream analysis."""
