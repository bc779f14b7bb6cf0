"""DataFrame → DataFrame operators: audits, star schema, sales reports, segmentation."""
