"""Models fitted to ledger data: account suggestion, forecasting, segmentation and chart of accounts alignment."""
