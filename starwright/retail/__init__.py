"""A layered retail warehouse: raw, staging, intermediate and marts, with tests and reconciliation."""
