"""Tests for the corpus operators. All inline texts and URLs are synthetic test data."""
