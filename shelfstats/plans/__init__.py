"""Report plans: compositions of operators that answer one business question each."""
