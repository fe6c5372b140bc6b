"""Crash-domain reports, audits and analyses built from the operators."""
