"""The analyses: pure DataFrame-to-DataFrame functions plus jobs that read tables."""
