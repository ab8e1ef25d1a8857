"""Jobs and reports that apply the operators to retail sales and ticket tax records."""
