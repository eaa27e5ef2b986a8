"""File feed processing: watermarks, archiving and header drift detection."""
