"""Continuously maintained results over arriving sell-out feeds."""
