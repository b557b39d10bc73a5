"""Data quality audits for source deliveries and reconciliation across warehouse layers."""
