"""Diagnostic queries for tracing a reported value: individual load steps and simple fact queries."""
