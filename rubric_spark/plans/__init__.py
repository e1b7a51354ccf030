"""End-to-end batch jobs that chain operators, write the results and produce run reports."""
