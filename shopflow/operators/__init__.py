"""Reusable distributed building blocks of the shop queries."""
