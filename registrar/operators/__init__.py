"""Building blocks: reads, change application, accounts, notifications, access
decisions, data-quality audits and the shared distributed helpers."""
