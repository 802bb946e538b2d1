SELECT cid, bdate FROM silver_demographics WHERE bdate NOT BETWEEN DATE '1892-06-30' AND DATE '2002-06-30'
