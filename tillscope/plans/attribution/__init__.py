"""Attribution of sales and customers to promotions."""
