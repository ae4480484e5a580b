"""Taxi rides: statistics, envelopes, audits and models."""
