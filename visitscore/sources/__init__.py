"""Readers and writers: session export, stored scores, CRM list, tables."""
