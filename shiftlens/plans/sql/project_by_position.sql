SELECT seller_code, seller_name, agency, town FROM sellers
