"""Jobs that write: dataset builds, month imports and deletes, publishing, reports."""
