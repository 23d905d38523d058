"""Data marts for listening activity, accounts and the catalogue."""
