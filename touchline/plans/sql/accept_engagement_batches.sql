{{receipts}}
