"""Exact analyses of funnels, audiences, navigation and merchandise."""
