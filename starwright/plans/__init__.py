"""Job orchestration: resumable stages, concurrent steps and the audit log."""
