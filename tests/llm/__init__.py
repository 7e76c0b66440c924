"""Tests for the corpus operators. All texts, addresses and benchmark items are synthetic."""
