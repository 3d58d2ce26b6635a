"""DataFrame operators: staging, marts, analysis, reports and audits."""
