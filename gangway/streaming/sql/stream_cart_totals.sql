-- uses: cart_totals
SELECT destination, start_date, bookings, passengers, total_price FROM cart_totals WHERE level = 2
