"""Models trained on verdicts, outcomes and behaviour."""
